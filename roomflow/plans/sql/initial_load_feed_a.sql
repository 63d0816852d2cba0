-- uses: fresh, live, positions_fresh, facilities, fresh_with_facilities
SELECT * FROM fresh_fac
