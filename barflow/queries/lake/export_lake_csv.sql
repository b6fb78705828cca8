SELECT symbol || strftime(ts, '/%Y/%-m/data_%-d.csv') AS file_path, * FROM stored_bars
