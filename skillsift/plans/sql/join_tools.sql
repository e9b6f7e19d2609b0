SELECT id, tools_text FROM jobs
