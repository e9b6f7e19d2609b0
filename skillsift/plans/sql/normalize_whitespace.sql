SELECT id, trim(regexp_replace(description, '[\t-\r ]{2,}', ' ', 'g'), ' ') AS description FROM jobs
