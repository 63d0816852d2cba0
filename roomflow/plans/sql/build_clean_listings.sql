-- uses: merged, clean
SELECT * FROM clean
