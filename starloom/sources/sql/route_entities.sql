WITH ${records}
SELECT * FROM sound
