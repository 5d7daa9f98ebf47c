SELECT *,
       CASE WHEN copay_amount < 10 THEN 'Low (<$10)' WHEN copay_amount < 25 THEN 'Medium ($10-$25)'
            WHEN copay_amount < 50 THEN 'High ($25-$50)' ELSE 'Very High (>$50)' END AS copay_category,
       CASE WHEN days_supply IN (30, 60, 90) THEN days_supply || '-day' ELSE 'Other' END AS supply_category,
       copay_amount > 50 AS is_high_value_drug,
       pharmacy_type = 'specialty' AS is_specialty
FROM pharmacy_raw
QUALIFY row_number() OVER (
    PARTITION BY rx_id
    ORDER BY ingestion_timestamp DESC, member_id DESC, fill_date DESC, drug_name DESC, copay_amount DESC,
             days_supply DESC, pharmacy_type DESC, denied_flag DESC, denied_reason DESC, source_file DESC) = 1
