SELECT * FROM pharmacy_raw
