-- Offers by the promotion found in the catalog, and by channel.
SELECT catalog_id AS promotion_id, channel, name AS promotion_name, category AS promotion_type,
       count(*) AS offers, count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status = 'accepted') / count(*) AS offer_acceptance_rate
FROM made_offers o LEFT JOIN dim_catalog ON catalog_id = o.promotion_id AND kind = 'promotion'
GROUP BY ALL
