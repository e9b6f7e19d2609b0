-- The first sighting of every id.
SELECT * FROM sightings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, query, pos) = 1
