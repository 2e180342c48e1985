"""Jobs over the league tables. Each query function takes ``(spark, data_dir)``,
reads the tables it needs from ``data_dir`` and returns a DataFrame; ``run_*``
functions also write their outputs."""
