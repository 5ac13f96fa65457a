SELECT trim(discount_id, ' ') AS discount_id, trim(sls_ord_num, ' ') AS order_num
FROM marketing_sales_discount
