-- Station records whose name contains LA GUARDIA exactly.
SELECT name, usaf FROM stations WHERE contains(name, 'LA GUARDIA')
