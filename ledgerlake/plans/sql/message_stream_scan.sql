-- Every record of the topic, all six columns unchanged.
SELECT key, value, topic, partition, "offset", timezone('UTC', timestamp) AS timestamp FROM transfer_messages
