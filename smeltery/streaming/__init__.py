"""Continuous loads with Structured Streaming.

Each job watches a table in ``data_dir`` for new files and maintains a table in ``warehouse`` (a
scratch warehouse by default). Without an ``interval``, it processes the available data and returns
the target table; rerunning it on the same warehouse resumes from the checkpoint. With an
``interval``, it runs until stopped.

No job uses a watermark, because the warehouse accepts arbitrarily late data.
"""
