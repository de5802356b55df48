SELECT t.ticket_number, t.flight_id, t.passenger_id, p.lastname, p.firstname, p.patronymic,
       p.passport_number, p.citizenship
FROM flight_ticket t LEFT JOIN passenger p USING (passenger_id)
WHERE t.passenger_id IS NOT NULL
