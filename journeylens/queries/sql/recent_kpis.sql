-- uses: executive_kpis
SELECT * FROM executive_kpis ORDER BY call_date DESC LIMIT 7
