-- uses: fresh
SELECT * FROM fresh_open
