SELECT DISTINCT dt FROM landed_lines
