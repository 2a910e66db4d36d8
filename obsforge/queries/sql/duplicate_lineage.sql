-- uses: feed_fates
SELECT row_id, fate AS kind, if(fate = 'EXACT', first_of_text, first_of_meaning) AS kept_row_id
FROM feed_fates WHERE fate IN ('EXACT', 'NORMALIZED')
