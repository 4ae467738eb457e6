SELECT msg_offset, status, vendor, fare FROM decoded_messages
