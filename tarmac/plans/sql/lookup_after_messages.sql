-- The lookup table after all messages.
SELECT * FROM table_from_messages
UNION ALL
SELECT * FROM airport_lookup ANTI JOIN table_from_messages USING (airport_id)
