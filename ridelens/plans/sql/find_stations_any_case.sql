-- Station records whose normalised name contains the normalised text.
SELECT name, usaf FROM stations
WHERE contains(upper(trim(regexp_replace(name, '\s+', ' ', 'g'))), 'LA GUARDIA')
