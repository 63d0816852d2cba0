-- uses: elements, parsed_pages
SELECT * FROM parsed_pages
