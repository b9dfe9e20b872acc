SELECT * FROM summaries
