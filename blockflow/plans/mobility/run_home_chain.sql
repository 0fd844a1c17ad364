-- uses: intra_metro_flows
SELECT * FROM intra_metro_flows
