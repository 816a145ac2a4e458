SELECT *, date_diff('second', opened, close_date) / 3600 AS hours
FROM {{described_facts}}
WHERE close_date >= opened
