-- The nested leaves of every archived listing.
SELECT record_id, station_id, snapshot_at, rental_uris.app AS rental_uris_app, rental_uris.web AS rental_uris_web,
       kiosk.staffed AS kiosk_staffed, kiosk.hours.opens AS kiosk_hours_opens, kiosk.hours.closes AS kiosk_hours_closes,
       len(station_services)::INTEGER AS service_count
FROM station_info_history
