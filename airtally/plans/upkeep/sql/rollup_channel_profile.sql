FROM {{channel_profile}}
