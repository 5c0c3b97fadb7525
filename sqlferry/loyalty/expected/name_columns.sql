SELECT line_id, if(len(outlet) >= 2, 'ok', 'short') AS status,
       if(status = 'ok', outlet[1], NULL) AS outlet_id, if(status = 'ok', outlet[2], NULL) AS outlet_name
FROM staged_redemptions
