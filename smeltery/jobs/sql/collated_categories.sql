-- uses: silver_categories, key_spellings
-- Each row under every spelling of its key, so that an exact join finds it.
SELECT original.* REPLACE (other.spelling AS id)
FROM silver_categories AS original
JOIN key_spellings AS own ON own.spelling = id
JOIN key_spellings AS other USING (folded)
