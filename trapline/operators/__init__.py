"""DataFrame operators: cleaning, geolocation, sessions, entities, reports, audits, merges."""
