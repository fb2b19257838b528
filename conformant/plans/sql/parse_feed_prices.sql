SELECT src AS source_system, raw AS raw_text, local_value, eur_value FROM parsed_prices
