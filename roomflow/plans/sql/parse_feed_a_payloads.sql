-- uses: fresh
SELECT * FROM fresh_all
