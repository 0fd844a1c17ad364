-- uses: monthly_od_home_summed
SELECT * FROM monthly_od_home_summed
