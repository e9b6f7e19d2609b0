SELECT * FROM posting_versions
