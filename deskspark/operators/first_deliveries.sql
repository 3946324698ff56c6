-- Each change once.
SELECT DISTINCT ON (change_id) * FROM ticket_changes
