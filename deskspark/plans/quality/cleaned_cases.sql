SELECT * FROM ticket_rows WHERE row_no IN (SELECT row_no FROM {{flagged_snapshot}} WHERE NOT flagged)
