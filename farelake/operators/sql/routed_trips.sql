SELECT * FROM clean_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
