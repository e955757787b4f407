-- The keywords of each journey that a message contains.
SELECT contact_id,
       [word FOR word IN ['bill', 'billing', 'invoice', 'charge', 'charged', 'payment', 'pay',
                          'balance', 'due', 'refund', 'overcharge', 'first bill', 'statement',
                          'autopay', 'late fee', 'proration', 'activation fee']
        IF contains(lower(message), word)] AS billing_hits,
       [word FOR word IN ['outage', 'down', 'slow', 'degrad', 'latency', 'packet', 'drop',
                          'no service', 'not working', 'ticket', 'work order', 'technician',
                          'appointment', 'cancel', 'cancellation', 'disconnect', 'retention',
                          'leave', 'switch', 'credit', 'compensat', 'reliab', 'speed issue']
        IF contains(lower(message), word)] AS service_hits,
       [word FOR word IN ['add', 'upgrade', 'cross-sell', 'crosssell', 'upsell', 'bundle', 'offer',
                          'promo', 'promotion', 'deal', 'new service', 'new product', 'mobile',
                          'internet', 'tv', 'phone line', 'plan', 'recommend', 'discount', 'save',
                          'eligible']
        IF contains(lower(message), word)] AS crosssell_hits
FROM typed_contacts
