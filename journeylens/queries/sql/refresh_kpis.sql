-- uses: calls_after_loading as call_center_raw, interactions_after_loading as digital_interactions_raw, executive_kpis
SELECT * FROM executive_kpis
