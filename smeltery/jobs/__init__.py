"""Full-load jobs that rebuild warehouse layers, and their run log."""
