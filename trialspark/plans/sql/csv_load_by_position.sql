-- Loading gives back what was written.
SELECT * EXCLUDE (batch_id, received_at) FROM registry_export
