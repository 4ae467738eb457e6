SELECT msg_offset, sent_at, status AS reason, payload
FROM decoded_messages
WHERE status IN ('bad_encoding', 'bad_json', 'not_object', 'bad_fare')
