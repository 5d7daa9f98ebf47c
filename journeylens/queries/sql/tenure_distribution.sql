-- uses: silver_members
SELECT tenure_bucket, count(*) AS member_count FROM silver_members GROUP BY ALL
