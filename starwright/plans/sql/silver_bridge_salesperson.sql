SELECT trim(salesperson_id, ' ') AS salesperson_id, trim(sls_ord_num, ' ') AS order_num
FROM marketing_salesperson_sales
