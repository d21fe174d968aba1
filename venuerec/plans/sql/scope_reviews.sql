SELECT * FROM reviews WHERE business_id IN (SELECT business_id FROM ${scope})
