-- Each profile as display values.
WITH products AS (
    SELECT map(list(catalog_id), list(name)) AS names FROM dim_catalog WHERE kind = 'product'
)
SELECT account_id,
       coalesce(array_to_string([coalesce(names[trim(id, ' ')], trim(id, ' '))
                                 FOR id IN string_split(product_list, ',')
                                 IF trim(id, ' ') <> ''], ', '), '') AS product_names,
       coalesce(names[top_crosssell_product], top_crosssell_product) AS top_crosssell_product_name,
       upper(left(concat(first_name, ' '), 1) || left(concat(last_name, ' '), 1)) AS initials,
       printf('$%.2f', total_mrc) AS mrc_text, printf('$%.2f', open_balance) AS balance_text,
       coalesce(printf('$%.2f', last_invoice_amount), '—') AS last_invoice_text,
       round(churn_probability * 100)::BIGINT AS risk_percent,
       if(last_invoice_paid, 'current', 'payment due') AS payment_label
FROM customer_360, products
