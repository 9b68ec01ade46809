-- uses: batch_score
SELECT * FROM batch_score
