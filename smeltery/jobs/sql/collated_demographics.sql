-- uses: silver_demographics, key_spellings
-- Each row under every spelling of its key, so that an exact join finds it.
SELECT original.* REPLACE (other.spelling AS cid)
FROM silver_demographics AS original
JOIN key_spellings AS own ON own.spelling = cid
JOIN key_spellings AS other USING (folded)
