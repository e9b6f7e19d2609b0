SELECT search_id, phrase, id, title, posted_date FROM search_checks WHERE is_hit
