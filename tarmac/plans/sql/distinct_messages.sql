-- Every message once.
SELECT DISTINCT * FROM airport_messages
