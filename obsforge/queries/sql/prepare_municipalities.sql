-- uses: city_municipalities
SELECT * FROM city_municipalities
