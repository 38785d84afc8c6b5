regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:[''’.][\p{L}\p{N}_]+)*')
