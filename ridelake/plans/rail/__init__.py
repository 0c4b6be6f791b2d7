"""Rail demand, ride and ridership metrics derived from turnstile taps."""
