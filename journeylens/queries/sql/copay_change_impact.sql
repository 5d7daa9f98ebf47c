-- uses: silver_pharmacy, current_calls
WITH fills AS (
    SELECT * FROM silver_pharmacy
    WHERE member_id IS NOT NULL AND drug_name IS NOT NULL AND fill_date IS NOT NULL AND isfinite(copay_amount)
      AND denied_flag IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY member_id, drug_name, fill_date ORDER BY rx_id DESC NULLS LAST) = 1
), refills AS (
    SELECT member_id, drug_name, fill_date, moved,
           CASE WHEN moved > 0 THEN 'up' WHEN moved < 0 THEN 'down' ELSE 'same' END AS direction
    FROM (SELECT *, copay_amount - lag(copay_amount) OVER (PARTITION BY member_id, drug_name ORDER BY fill_date) AS moved
          FROM fills)
    WHERE moved IS NOT NULL
), pairs AS (
    SELECT * FROM refills JOIN current_calls USING (member_id) WHERE call_date - fill_date BETWEEN 0 AND 7
), shares AS (
    SELECT drug_name, direction, count(*) AS refills, avg(moved) AS avg_copay_change,
           count(followed) AS refills_then_call, 100 * refills_then_call / count(*) AS call_pct
    FROM refills LEFT JOIN (SELECT DISTINCT member_id, drug_name, fill_date, true AS followed FROM pairs)
        USING (member_id, drug_name, fill_date)
    GROUP BY drug_name, direction
), costs AS (
    SELECT drug_name, direction, count(*) AS calls, sum(estimated_call_cost) AS cost
    FROM (SELECT DISTINCT drug_name, direction, call_id, estimated_call_cost FROM pairs) GROUP BY ALL
)
SELECT s.*, s.call_pct / nullif(usual.call_pct, 0) AS call_lift, coalesce(calls, 0) AS calls_after,
       coalesce(cost, 0) AS call_cost
FROM shares s LEFT JOIN costs USING (drug_name, direction)
LEFT JOIN shares usual ON usual.drug_name = s.drug_name AND usual.direction = 'same'
