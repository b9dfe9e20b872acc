SELECT feed, text AS line_text FROM published
