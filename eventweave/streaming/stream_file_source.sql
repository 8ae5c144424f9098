-- Watched event files of the drop area with their arrival time.
SELECT file_path, arrived_at FROM raw_files WHERE starts_with(file_path, 'events/') AND ends_with(file_path, '.json')
