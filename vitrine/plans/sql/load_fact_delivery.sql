SELECT * FROM fact_delivery
