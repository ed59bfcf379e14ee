-- uses: current_matrix
-- Current, de-duplicated matrix rows with a non-empty cleaned label.
SELECT * FROM current_matrix WHERE label IS NOT NULL
