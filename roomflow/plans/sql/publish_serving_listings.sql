-- uses: merged, serving
SELECT * FROM serving
