-- uses: triaged_lines
SELECT feed, line_text, reason FROM triaged_lines WHERE outcome = 'rejected'
