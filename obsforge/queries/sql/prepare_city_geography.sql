-- uses: city_geography
SELECT * FROM city_geography
