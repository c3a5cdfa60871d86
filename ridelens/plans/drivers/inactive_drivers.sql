SELECT id AS driver_id FROM drivers
EXCEPT
SELECT driver_id FROM rides
