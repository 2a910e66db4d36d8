-- uses: enriched
SELECT * FROM enriched
WHERE enrichment_status = 'COMPLETE' AND temperature_c IS NOT NULL AND humidity_pct BETWEEN 0 AND 100
    AND precipitation_mm >= 0 AND wind_speed_kmh >= 0 AND energy_kwh >= 0
