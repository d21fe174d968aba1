-- Each business once.
SELECT DISTINCT * FROM businesses
