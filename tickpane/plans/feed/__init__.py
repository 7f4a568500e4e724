"""Jobs on raw messages: decoding, validation, subscriptions and delivery."""
