SELECT line_no, packed, string_split(packed, ',') AS fields FROM shop_lines
