SELECT line_id, file_name, line_no, value,
       starts_with(value, 'make') AS dropped,
       value = 'make,model,priceUSD,year,condition,mileage,fuel_type,volume(cm3),color,transmission,drive_unit,segment' AS exact_header,
       line_no = 0 AS first_line
FROM listing_lines
WHERE lower(substring(value, 1, 4)) = 'make'
