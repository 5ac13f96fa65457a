SELECT DISTINCT * FROM $silver_sales
