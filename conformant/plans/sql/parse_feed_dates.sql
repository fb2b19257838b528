SELECT src AS source_system, raw AS raw_text, parsed FROM parsed_dates
